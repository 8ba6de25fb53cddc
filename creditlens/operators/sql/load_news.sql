-- Every stored article, typed, repeats kept.
SELECT article_id, company_id, date, headline, text, source, author, category, url, word_count, publish_time
FROM news_articles
