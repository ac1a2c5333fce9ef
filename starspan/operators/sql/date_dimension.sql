-- The date dimension, with its offsets counted from the report day.
WITH days AS (
    SELECT
        range::DATE AS d,
        DATE '2024-06-30' AS today,
        d - dayofweek(d)::INT AS sunday,
        d + INTERVAL 7 MONTH AS shifted
    FROM range(DATE '1970-01-01', DATE '2050-12-31', INTERVAL 1 DAY)
)
SELECT
    strftime(d, '%Y%m%d')::INT AS date_key,
    d AS date,
    day(d)::INT AS day,
    if(day(d) BETWEEN 11 AND 13, 'th', coalesce(['st', 'nd', 'rd'][day(d) % 10], 'th'))
        AS day_suffix,
    (dayofweek(d) + 1)::INT AS weekday,
    dayname(d) AS weekday_name,
    upper(strftime(d, '%a')) AS weekday_name_short,
    dayname(d)[1] AS weekday_name_first_letter,
    (row_number() OVER (PARTITION BY last_day(d), dayofweek(d) ORDER BY d))::INT
        AS weekday_in_month,
    dayofyear(d)::INT AS day_of_year,
    (dense_rank() OVER (PARTITION BY last_day(d) ORDER BY sunday))::INT AS week_of_month,
    (dense_rank() OVER (PARTITION BY year(d) ORDER BY sunday))::INT AS week_of_year,
    month(d)::INT AS month,
    monthname(d) AS month_name,
    upper(strftime(d, '%b')) AS month_name_short,
    monthname(d)[1] AS month_name_first_letter,
    quarter(d)::INT AS quarter,
    ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name,
    year(d)::INT AS year,
    strftime(d, '%m%Y') AS mmyyyy,
    upper(strftime(d, '%b%Y')) AS month_year,
    isodow(d) >= 6 AS is_weekend,
    strftime(d, '%m-%d') = '12-25' AS is_holiday,
    if(is_holiday, 'Christmas', NULL) AS holiday_name,
    if(strftime(d, '%m-%d') = '02-14', 'Valentines Day', NULL) AS special_day,
    year(shifted)::INT AS financial_year,
    quarter(shifted)::INT AS financial_quarter,
    month(shifted)::INT AS financial_month,
    make_date(year(d), 1, 1) AS first_date_of_year,
    make_date(year(d), 12, 31) AS last_date_of_year,
    date_trunc('quarter', d)::DATE AS first_date_of_quarter,
    last_day(make_date(year(d), quarter(d) * 3, 1)) AS last_date_of_quarter,
    date_trunc('month', d)::DATE AS first_date_of_month,
    last_day(d) AS last_date_of_month,
    sunday AS first_date_of_week,
    sunday + 6 AS last_date_of_week,
    date_diff('year', today, d)::INT AS year_offset,
    date_diff('quarter', today, d)::INT AS quarter_offset,
    date_diff('month', today, d)::INT AS month_offset,
    ((sunday - (today - dayofweek(today)::INT)) // 7)::INT AS week_offset,
    (d - today)::INT AS day_offset
FROM days
UNION ALL BY NAME
SELECT -1 AS date_key, DATE '2050-12-31' AS date
