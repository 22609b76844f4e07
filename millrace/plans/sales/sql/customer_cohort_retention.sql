-- uses: current_invoices
WITH visits AS (
    SELECT CustomerCardNo, date_trunc('week', sale_date)::DATE AS monday,
           min(monday) OVER (PARTITION BY CustomerCardNo) AS cohort_week
    FROM current_invoices
    WHERE CustomerCardNo IS NOT NULL AND CreatedTime IS NOT NULL
), cohorts AS (
    SELECT cohort_week, count(DISTINCT CustomerCardNo) AS cohort_cards FROM visits GROUP BY ALL
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later,
       count(DISTINCT CustomerCardNo) AS active_cards, cohort_cards, active_cards / cohort_cards AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_later, cohort_cards
