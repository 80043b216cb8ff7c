WITH daily AS (
    SELECT model_name, day_no, {{confusion_counts}} FROM ({{all_history_scores}}) GROUP BY ALL
)
SELECT
    today.*,
    sum(week.tp) / nullif(sum(week.tp + week.fp), 0) AS week_precision,
    sum(week.tp) / nullif(sum(week.tp + week.fn), 0) AS week_recall
FROM daily AS today
JOIN daily AS week
    ON week.model_name = today.model_name AND today.day_no - week.day_no BETWEEN 0 AND 6
GROUP BY ALL
