-- uses: eligible_claims
SELECT client, product,
       sum(if(day >= '2024-06-01', amount_or_zero, 0)) AS charges,
       sum(if(month(day) = 5, amount_or_zero, 0)) AS charges_last_month,
       sum(if(year(day) = 2023, amount_or_zero, 0)) AS charges_last_year,
       nullif(charges::DOUBLE / charges_last_month::DOUBLE - 1, 'NaN') AS month_change,
       nullif(charges::DOUBLE / charges_last_year::DOUBLE - 1, 'NaN') AS year_change
FROM eligible_claims
WHERE day(day) <= 20 AND strftime(day, '%Y-%m') IN ('2024-06', '2024-05', '2023-06')
GROUP BY client, product
