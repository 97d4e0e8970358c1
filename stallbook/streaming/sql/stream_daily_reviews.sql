-- Distinct reviews and their mean score per day.
SELECT review_creation_date::DATE AS review_day, count(*) AS review_count,
       count(*) FILTER (review_score = 1) AS one_star_count, avg(review_score) AS avg_review_score
FROM (SELECT DISTINCT review_id, order_id, review_score, review_creation_date FROM order_reviews)
WHERE review_day IS NOT NULL
GROUP BY ALL
