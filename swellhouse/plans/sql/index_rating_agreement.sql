-- uses: surf_scores
WITH pairs AS (
    SELECT spot_id, rater_id, rating, unnest(['surf', 'swell', 'wind', 'tide']) AS component,
        unnest([surf_index, swell_index, wind_index, tide_index]) AS score
    FROM (FROM session_ratings
        QUALIFY row_number() OVER (PARTITION BY spot_id, rater_id, observation_time ORDER BY ingested_at DESC, id DESC) = 1)
    JOIN surf_scores USING (spot_id, observation_time)
    WHERE rating BETWEEN 0 AND 10 AND surf_index IS NOT NULL
),
ranked AS (
    SELECT *, rank() OVER by_rating + count(*) OVER by_rating AS x, rank() OVER by_score + count(*) OVER by_score AS y
    FROM pairs
    WINDOW by_rating AS (PARTITION BY spot_id, component ORDER BY rating),
        by_score AS (PARTITION BY spot_id, component ORDER BY round(score, 9))
)
SELECT spot_id, component, count(*) AS ratings, count(DISTINCT rater_id) AS raters, avg(rating) AS rating_avg,
    avg(score) AS index_avg, if(min(x) < max(x) AND min(y) < max(y), round(corr(x, y), 9), NULL) AS rank_correlation
FROM ranked GROUP BY spot_id, component
