SELECT lease_id, month, count(*) AS entries, round(coalesce(sum(sales_volume), 0), 2) AS sales_total,
    max(transaction_date) AS last_sale
FROM live_sales
WHERE lease_id IS NOT NULL AND month IS NOT NULL
GROUP BY lease_id, month
