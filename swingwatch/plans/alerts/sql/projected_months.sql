-- uses: monthly_totals
SELECT *, claims::DOUBLE * 1.5 AS claims_projected, charges::DOUBLE * 1.5 AS charges_projected
FROM monthly_totals
