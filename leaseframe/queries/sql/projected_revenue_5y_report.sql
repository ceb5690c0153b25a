SELECT company_relation_id, property_name, lease_name, lease_start, lease_end, tenant_name,
    sum(if(day = DATE '2026-01-01', revenue, 0)) AS first_month,
    sum(if(year(day) = 2026, revenue, 0)) AS year_1,
    sum(if(year(day) = 2027, revenue, 0)) AS year_2,
    sum(if(year(day) = 2028, revenue, 0)) AS year_3,
    sum(if(year(day) = 2029, revenue, 0)) AS year_4,
    sum(if(year(day) = 2030, revenue, 0)) AS year_5,
    sum(revenue) AS five_year_total
FROM named_revenue
GROUP BY ALL
