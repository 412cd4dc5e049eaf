-- Each day's revenue beside its trailing week, its month so far and the same weekday a year ago.
-- The frames are ranges of dates, so days without sales do not stretch them.
WITH measures AS (
    SELECT
        sales_date,
        gross_revenue,
        sum(gross_revenue) OVER (
            ORDER BY unix_date(sales_date) RANGE BETWEEN 6 PRECEDING AND CURRENT ROW
        ) AS trailing_week,
        sum(gross_revenue) OVER (
            PARTITION BY trunc(sales_date, 'month') ORDER BY sales_date
        ) AS month_to_date,
        max(gross_revenue) OVER (
            ORDER BY unix_date(sales_date) RANGE BETWEEN 364 PRECEDING AND 364 PRECEDING
        ) AS revenue_prior_year
    FROM IDENTIFIER(:gold || '.sales_daily')
)

SELECT
    sales_date,
    gross_revenue,
    CAST(trailing_week AS DECIMAL(18, 2)) AS revenue_7d,
    CAST(month_to_date AS DECIMAL(18, 2)) AS revenue_mtd,
    revenue_prior_year,
    try_divide(double(gross_revenue), double(revenue_prior_year)) AS growth_factor
FROM measures
