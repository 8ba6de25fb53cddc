"""creditlens: corporate credit-rating analytics on Apache Spark.

Loads issuer profiles, news, quarterly financials and rating actions; builds
numeric, calendar, rating-history and TF-IDF features; trains and evaluates
rating classifiers; enriches news with sentiment and topics from
user-supplied models; and moves ratings by industry, market and sentiment
rules.  Every step is a DataFrame transformation planned by Catalyst.
"""

__version__ = "0.1.0"
