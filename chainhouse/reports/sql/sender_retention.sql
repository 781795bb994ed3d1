WITH sent AS (SELECT from_address, date_trunc('week', local_date)::DATE AS week FROM timed_tx),
members AS (
    SELECT from_address, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM sent GROUP BY from_address
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT from_address) AS active_senders, cohort_size, active_senders / cohort_size AS retention
FROM sent JOIN members USING (from_address)
GROUP BY cohort_week, weeks_later, cohort_size
