SELECT company_relation_id, property_name, count(*) AS report_rows, sum(first_month) AS first_month,
    sum(year_1) AS year_1, sum(year_2) AS year_2, sum(year_3) AS year_3, sum(year_4) AS year_4, sum(year_5) AS year_5,
    sum(five_year_total) AS five_year_total
FROM projected_revenue_5y_report
GROUP BY company_relation_id, property_name
