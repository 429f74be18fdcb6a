-- uses: past_months
SELECT threshold_pct::INT AS threshold_pct,
       count(swung) AS flagged,
       count(*) FILTER (swung) AS confirmed,
       (SELECT count(*) FROM past_months WHERE previous > 0 AND swung) - confirmed AS missed,
       confirmed / nullif(flagged, 0) AS precision_rate,
       confirmed / (SELECT nullif(count(*), 0) FROM past_months WHERE previous > 0 AND swung)
           AS recall_rate
FROM range(5, 101, 5) AS thresholds(threshold_pct)
LEFT JOIN past_months ON previous > 0 AND abs(run_rate / previous - 1) >= threshold_pct / 100
GROUP BY thresholds.threshold_pct
