-- uses: historical_fact
SELECT spot_id, count(*) AS period_hours, quantile_cont(swell_period_s, 0.25) AS period_p25_s,
    quantile_cont(swell_period_s, 0.5) AS period_median_s, quantile_cont(swell_period_s, 0.75) AS period_p75_s,
    quantile_cont(swell_period_s, 0.9) AS period_p90_s,
    avg((swell_period_s BETWEEN scoring.period_optimal_min_s AND scoring.period_optimal_max_s)::INT)
        FILTER (scoring.period_optimal_min_s + scoring.period_optimal_max_s IS NOT NULL) AS optimal_share
FROM historical_fact JOIN spot_profiles USING (spot_id)
WHERE swell_period_s > 0
GROUP BY spot_id
