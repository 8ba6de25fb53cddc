-- Every stored company profile, typed, repeats kept.
SELECT company_id, industry, size, country, region, main_product, year_founded, sector, employee_count,
       market_cap_category
FROM companies
