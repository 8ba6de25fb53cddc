"""Ready-to-run jobs over a folder of source tables.

Each job takes a session and the folder holding the Parquet source tables
(``<base>/<table>.parquet``) and returns a DataFrame; nothing runs until the
caller acts on it, apart from the bounded lookups some jobs resolve first
(market factor, category lists, fitted statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.scale import shift_notches
from ..operators import calibration as cal
from ..operators import (categories, combine, evaluation, generation, history, insight, metrics, sentiment,
                         text_features, topics)
from ..session import checkpointed, fresh_folder
from ..sources import intake, tables

# Notch adjustments applied by the notch-shift job unless given.
DEFAULT_NOTCH_ADJUSTMENTS = [-2.5, -1.0, -0.1, 0.0, 0.8, 1.0, 2.5, 30.0]


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    return tables.read_table(spark, base, name)


# ---------------------------------------------------------------- sources

def load_news(spark: SparkSession, base: str) -> DataFrame:
    """Every stored article, typed by name; fails if a required column is missing."""
    return tables.load_news(spark, base)


def load_companies(spark: SparkSession, base: str) -> DataFrame:
    """Every stored company profile, typed by name."""
    return tables.load_companies(spark, base)


def load_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Every stored rating action, typed by name."""
    return tables.load_ratings(spark, base)


def load_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Every stored metrics row, typed by name."""
    return tables.load_metrics(spark, base)


def dataset_summary(spark: SparkSession, base: str) -> DataFrame:
    """Row count, column count and names of the four source tables."""
    return combine.dataset_summary(spark, base)


def quarantine_sources(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Rows of the source tables that a rating run can use, and those set aside with the reason, counted.

    The rows are written below ``folder``: ``usable`` can serve as the source folder of a rating run."""
    return intake.quarantine_tables(spark, base, folder or fresh_folder(spark, "screened-sources"))


# ---------------------------------------------------------------- calibration

def market_factor(spark: SparkSession, base: str) -> DataFrame:
    """The three market indicators and their weighted sum."""
    return cal.market_indicators(_t(spark, base, "market_conditions"))


def industry_factor(spark: SparkSession, base: str) -> DataFrame:
    """Each company's industry adjustment in notches."""
    return cal.industry_factor(_t(spark, base, "companies"), _t(spark, base, "industry_adjustments"))


def latest_rating(spark: SparkSession, base: str) -> DataFrame:
    """Each company's latest non-NULL rating."""
    return history.latest_rating(_t(spark, base, "credit_ratings"))


def shift_notches_job(spark: SparkSession, base: str,
                      adjustments: list[float] | None = None) -> DataFrame:
    """Every rating action moved by each of several notch adjustments."""
    adj = DEFAULT_NOTCH_ADJUSTMENTS if adjustments is None else adjustments
    ratings = _t(spark, base, "credit_ratings").select("action_id", "rating")
    steps = F.explode(F.array(*[F.lit(float(a)) for a in adj]).cast("array<double>")).alias("adjustment")
    out = ratings.select("action_id", "rating", steps)
    return out.select("action_id", "adjustment", "rating",
                      shift_notches(F.col("rating"), F.col("adjustment")).alias("shifted_rating"))


def current_rating_calibrated(spark: SparkSession, base: str) -> DataFrame:
    """Each rated company's latest rating moved by industry and market factors."""
    latest = history.latest_rating(_t(spark, base, "credit_ratings")).select("company_id", "rating")
    out = cal.calibrate(latest, "rating", _t(spark, base, "companies"),
                        _t(spark, base, "industry_adjustments"), _t(spark, base, "market_conditions"))
    return out.select(*cal.CALIBRATED_COLUMNS)


def calibrate_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Every stored prediction moved by industry and market factors."""
    preds = _t(spark, base, "rating_predictions").select("prediction_id", "company_id",
                                                         "predicted_rating")
    out = cal.calibrate(preds, "predicted_rating", _t(spark, base, "companies"),
                        _t(spark, base, "industry_adjustments"), _t(spark, base, "market_conditions"))
    return out.select("prediction_id", *cal.CALIBRATED_COLUMNS)


def calibration_shift_summary(spark: SparkSession, base: str) -> DataFrame:
    """Notches moved by calibration, counted per company industry."""
    return cal.notch_shift_summary(calibrate_ratings(spark, base), _t(spark, base, "companies"))


def calibration_backtest(spark: SparkSession, base: str,
                         default_market_factor: float = cal.DEFAULT_MARKET_FACTOR) -> DataFrame:
    """Per model version, whether calibration by the market of the day brings predictions closer to the truth."""
    pairs = evaluation.prediction_pairs(_t(spark, base, "rating_predictions"), _t(spark, base, "credit_ratings"))
    return cal.calibration_backtest(pairs, _t(spark, base, "companies"), _t(spark, base, "industry_adjustments"),
                                    _t(spark, base, "market_history"), default_market_factor)


def sentiment_adjustment(spark: SparkSession, base: str) -> DataFrame:
    """Each company's clipped average news sentiment."""
    return sentiment.sentiment_adjustment(_t(spark, base, "companies"),
                                          _t(spark, base, "sentiment_logits"),
                                          _t(spark, base, "news_articles"))


def sentiment_rating_lag(spark: SparkSession, base: str) -> DataFrame:
    """Each rating action with the company's news sentiment of the 90 days before it."""
    return insight.sentiment_before_actions(_t(spark, base, "credit_ratings"), _t(spark, base, "news_articles"),
                                            _t(spark, base, "sentiment_logits"))


def company_credit_report(spark: SparkSession, base: str) -> DataFrame:
    """One row per company for an analyst: rating, newest prediction, news sentiment and main topic."""
    companies = _t(spark, base, "companies")
    scores = sentiment_features(spark, base)
    calibrated = cal.calibrate(insight.newest_predictions(_t(spark, base, "rating_predictions")), "predicted_rating",
                               companies, _t(spark, base, "industry_adjustments"),
                               _t(spark, base, "market_conditions"), sentiment=scores)
    return insight.company_overview(companies, _t(spark, base, "credit_ratings"), calibrated, scores,
                                    company_topic_mix(spark, base))


# ---------------------------------------------------------------- metrics

def derived_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Debt-to-equity and interest coverage of every metrics row."""
    return metrics.derived_ratios(_t(spark, base, "financial_metrics")).select(
        "company_id", "date", "debt_ratio", "operating_margin", "debt_to_equity",
        "interest_coverage")


def coverage_ratios(spark: SparkSession, base: str) -> DataFrame:
    """Floored interest coverage and debt-to-equity of every metrics row."""
    return metrics.coverage_ratios(_t(spark, base, "financial_metrics")).select(
        "company_id", "date", "interest_coverage_ratio", "debt_to_equity")


def clear_non_finite(spark: SparkSession, base: str) -> DataFrame:
    """Metrics with NaN and infinities turned into NULL."""
    return metrics.clear_non_finite(_t(spark, base, "financial_metrics"))


def impute_mean(spark: SparkSession, base: str) -> DataFrame:
    """Metrics with missing values filled by column means."""
    return metrics.impute_mean(_t(spark, base, "financial_metrics"))


def standardize(spark: SparkSession, base: str) -> DataFrame:
    """Z-scored metrics."""
    return metrics.standardize(_t(spark, base, "financial_metrics"))


def forward_fill(spark: SparkSession, base: str) -> DataFrame:
    """Metrics with each company's last known value carried forward."""
    rows = metrics.distinct_rows(_t(spark, base, "financial_metrics"))
    return metrics.forward_fill(rows).select("company_id", "date", *metrics.FILL_FORWARD_COLUMNS)


def prepare_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Fully prepared metrics: ratios, forward fill, mean fill and z-scores."""
    return metrics.prepare_metrics(_t(spark, base, "financial_metrics"))


def days_since_update(spark: SparkSession, base: str) -> DataFrame:
    """Days since each company's previous metrics row."""
    return metrics.days_since_update(_t(spark, base, "financial_metrics"))


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    """Calendar parts of each metrics date."""
    return metrics.calendar_features(_t(spark, base, "financial_metrics"))


def cyclical_features(spark: SparkSession, base: str) -> DataFrame:
    """Cyclical encodings of each metrics date."""
    return metrics.cyclical_features(_t(spark, base, "financial_metrics"))


def temporal_features(spark: SparkSession, base: str) -> DataFrame:
    """All date features of each metrics row."""
    return metrics.temporal_features(_t(spark, base, "financial_metrics"))


# ---------------------------------------------------------------- history

def rating_history(spark: SparkSession, base: str) -> DataFrame:
    """Per-company rating history statistics."""
    return history.rating_history(_t(spark, base, "credit_ratings"))


def attach_rating_history(spark: SparkSession, base: str) -> DataFrame:
    """Rating history statistics on every metrics row."""
    return history.attach_rating_history(_t(spark, base, "financial_metrics"),
                                         _t(spark, base, "credit_ratings"))


def point_in_time_history(spark: SparkSession, base: str) -> DataFrame:
    """Rating history of each metrics row from earlier actions only."""
    return history.point_in_time_history(_t(spark, base, "financial_metrics"),
                                         _t(spark, base, "credit_ratings"))


def rating_actions(spark: SparkSession, base: str) -> DataFrame:
    """Every rating action labelled against the company's previous one."""
    return history.rating_actions(_t(spark, base, "credit_ratings"))


def rating_transition_counts(spark: SparkSession, base: str) -> DataFrame:
    """How often each rating follows each other rating."""
    return history.rating_transitions(_t(spark, base, "credit_ratings"))


# ---------------------------------------------------------------- combining

def news_by_company(spark: SparkSession, base: str) -> DataFrame:
    """Each company's articles as aligned lists."""
    return combine.news_by_company(_t(spark, base, "news_articles"))


def normalize_text(spark: SparkSession, base: str) -> DataFrame:
    """One cleaned document per company of the news table."""
    return combine.company_documents(_t(spark, base, "news_articles"))


def combine_data(spark: SparkSession, base: str) -> DataFrame:
    """The company-quarter table: profile, news lists, latest rating and metrics."""
    return combine.combine_data(_t(spark, base, "companies"), _t(spark, base, "news_articles"),
                                _t(spark, base, "credit_ratings"),
                                _t(spark, base, "financial_metrics"))


def rating_context(spark: SparkSession, base: str) -> DataFrame:
    """Each profiled company's newest metrics with industry and size."""
    return combine.rating_context(_t(spark, base, "financial_metrics"), _t(spark, base, "companies"))


# ---------------------------------------------------------------- sentiment

def sentiment_from_logits(spark: SparkSession, base: str) -> DataFrame:
    """Label, confidence and probabilities of each scored article."""
    return sentiment.sentiment_from_logits(_t(spark, base, "sentiment_logits"))


def sentiment_features(spark: SparkSession, base: str) -> DataFrame:
    """Per-company news sentiment features."""
    return sentiment.sentiment_features(_t(spark, base, "sentiment_logits"),
                                        _t(spark, base, "news_articles"))


# ---------------------------------------------------------------- topics

def parse_topic_replies(spark: SparkSession, base: str) -> DataFrame:
    """Every captured topic reply parsed."""
    return topics.parse_topic_replies(_t(spark, base, "topic_replies"))


def classify_topics(spark: SparkSession, base: str) -> DataFrame:
    """One topic classification per article from its captured replies."""
    return topics.classify_topics(_t(spark, base, "topic_replies"))


def topic_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Share of classified articles per primary topic."""
    return topics.topic_distribution(topics.classify_topics(_t(spark, base, "topic_replies")))


def company_topic_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per company share of its classified articles per topic."""
    return topics.company_topic_mix(topics.classify_topics(_t(spark, base, "topic_replies")),
                                    _t(spark, base, "news_articles"))


def pending_topic_requests(spark: SparkSession, base: str) -> DataFrame:
    """Articles still to classify after a stop."""
    return topics.pending_topic_requests(_t(spark, base, "news_articles"),
                                         _t(spark, base, "topic_replies"))


def render_prompts(spark: SparkSession, base: str) -> DataFrame:
    """One topic-classification prompt per article."""
    return topics.render_topic_prompts(_t(spark, base, "news_articles"))


# ---------------------------------------------------------------- generation replies

def parse_article_replies(spark: SparkSession, base: str) -> DataFrame:
    """Captured article-generation replies parsed, with a status."""
    return generation.parse_article_replies(_t(spark, base, "generation_replies"))


def parse_json_replies(spark: SparkSession, base: str) -> DataFrame:
    """Captured profile, metrics and rating replies as typed columns with a status."""
    return generation.parse_json_replies(_t(spark, base, "generation_replies"))


def article_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Completed generated articles: defaults, id, date, URL and word count."""
    parsed = generation.parse_article_replies(_t(spark, base, "generation_replies"))
    return generation.complete_articles(parsed)


def generation_status_report(spark: SparkSession, base: str) -> DataFrame:
    """Generation replies counted by kind and parse status."""
    return generation.generation_status_report(_t(spark, base, "generation_replies"))


def pending_generation_requests(spark: SparkSession, base: str) -> DataFrame:
    """Company and kind pairs still to generate after a stop."""
    return generation.pending_generation_requests(_t(spark, base, "companies"),
                                                  _t(spark, base, "generation_replies"))


# ---------------------------------------------------------------- text features

def _company_term_counts(spark: SparkSession, base: str) -> tuple[DataFrame, int]:
    """Term counts per (company, term), saved once so the news is tokenised once
    for both the vocabulary and the weights, and the number of documents."""
    companies = _t(spark, base, "companies")
    counts = checkpointed(text_features.term_counts(_t(spark, base, "news_articles"), companies))
    n_docs = companies.select("company_id").distinct().count()
    return counts, n_docs


def tfidf_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """The 1,000 most frequent non-stop-word terms with document frequency and IDF."""
    counts, n_docs = _company_term_counts(spark, base)
    return text_features.fit_vocabulary(counts, n_docs)


def tfidf_features(spark: SparkSession, base: str) -> DataFrame:
    """L2-normalised TF-IDF weights of each company document, long form."""
    counts, n_docs = _company_term_counts(spark, base)
    vocab = text_features.fit_vocabulary(counts, n_docs)
    return text_features.tfidf_weights(counts, vocab)


# ---------------------------------------------------------------- sinks

def write_tables(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Write the news table as headed CSV into ``folder`` and read it back."""
    news = tables.load_news(spark, base)
    target = folder or fresh_folder(spark, "news-csv")
    tables.write_csv(news, target)
    return tables.read_csv(spark, target, news.schema)


def encode_categories(spark: SparkSession, base: str) -> DataFrame:
    """Integer codes of industry, size, country and region for each company."""
    return categories.encode_categories(_t(spark, base, "companies"))
