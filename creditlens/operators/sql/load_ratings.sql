-- Every stored rating action, typed.
SELECT action_id, company_id, date, rating, outlook, rationale, previous_rating, review_type
FROM credit_ratings
