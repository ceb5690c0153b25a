SELECT company_relation_id, property_name, lease_name, lease_start, lease_end, tenant_name, item_id,
    sum(if(day = DATE '2026-01-01', revenue, 0)) AS month_1,
    sum(if(day = DATE '2026-02-01', revenue, 0)) AS month_2,
    sum(if(day = DATE '2026-03-01', revenue, 0)) AS month_3,
    sum(if(day = DATE '2026-04-01', revenue, 0)) AS month_4,
    sum(if(day = DATE '2026-05-01', revenue, 0)) AS month_5,
    sum(if(day = DATE '2026-06-01', revenue, 0)) AS month_6,
    sum(if(day = DATE '2026-07-01', revenue, 0)) AS month_7,
    sum(if(day = DATE '2026-08-01', revenue, 0)) AS month_8,
    sum(if(day = DATE '2026-09-01', revenue, 0)) AS month_9,
    sum(if(day = DATE '2026-10-01', revenue, 0)) AS month_10,
    sum(if(day = DATE '2026-11-01', revenue, 0)) AS month_11,
    sum(if(day = DATE '2026-12-01', revenue, 0)) AS month_12,
    sum(if(year(day) = 2026, revenue, 0)) AS year_1,
    sum(if(year(day) = 2027, revenue, 0)) AS year_2,
    sum(if(year(day) = 2028, revenue, 0)) AS year_3
FROM named_revenue
WHERE year(day) <= 2028
GROUP BY ALL
