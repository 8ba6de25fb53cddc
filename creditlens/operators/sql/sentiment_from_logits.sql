-- Label, confidence and class probabilities of each distinct article's logits (softmax
-- shifted by the largest logit; first of negative, neutral, positive on ties).
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY article_id) AS k FROM sentiment_logits)
  WHERE k = 1),
e AS (
  SELECT article_id,
         logit_negative IS NOT NULL AND logit_neutral IS NOT NULL AND logit_positive IS NOT NULL AS ok,
         exp(logit_negative - greatest(logit_negative, logit_neutral, logit_positive)) AS ea,
         exp(logit_neutral - greatest(logit_negative, logit_neutral, logit_positive)) AS eb,
         exp(logit_positive - greatest(logit_negative, logit_neutral, logit_positive)) AS ec
  FROM l),
p AS (SELECT article_id, ok, ea / (ea + eb + ec) AS pn, eb / (ea + eb + ec) AS pu, ec / (ea + eb + ec) AS pp FROM e)
SELECT article_id,
       CASE WHEN NOT ok THEN NULL WHEN pn >= pu AND pn >= pp THEN 'negative'
            WHEN pu >= pp THEN 'neutral' ELSE 'positive' END AS sentiment,
       CASE WHEN ok THEN greatest(pn, pu, pp) END AS confidence,
       CASE WHEN ok THEN {'negative': pn, 'neutral': pu, 'positive': pp} END AS scores
FROM p
