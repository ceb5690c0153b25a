WITH history AS (
    SELECT id, if(json_valid(h.charges_detail), h.charges_detail, NULL) AS amounts,
        if(json_valid(h.calculation_details), h.calculation_details, NULL) AS dates
    FROM (SELECT id, unnest(cpi_history) AS h FROM live_charges)
    WHERE h.deleted_at IS NULL
    QUALIFY h.created_at = max(h.created_at) OVER (PARTITION BY id)
),
controls AS (SELECT id, k.* FROM (SELECT id, unnest(cpi_controls) AS k FROM live_charges) WHERE k.deleted_at IS NULL),
parsed AS (
    SELECT id,
        json_extract_string(amounts, ['newChargeAmount', 'previousChargeAmount', 'finalAdjustmentAmount']) AS money,
        [
            if(regexp_matches(text, ':.*[Z+-]'), make_timestamp(epoch_us(try_cast(text AS TIMESTAMPTZ))),
                try_cast(text AS TIMESTAMP))::DATE
            FOR text IN json_extract_string(dates, ['currentCPIDate', 'previousCPIDate'])
        ] AS days
    FROM history
)
SELECT c.id AS charge_id, c.lease_id, u.property_id, c.item_id, t.name AS tenant_name,
    try_cast(h.money[1] AS DECIMAL(10, 2)) AS new_amount, try_cast(h.money[2] AS DECIMAL(10, 2)) AS previous_amount,
    try_cast(h.money[3] AS DOUBLE) AS adjustment, adjustment / nullif(previous_amount, 0) AS rate,
    h.days[1] AS current_cpi_date, h.days[2] AS previous_cpi_date, k.next_adjustment_date, k.index_1, k.area_1,
    k.floor_percent
FROM live_charges c
JOIN placed_units u ON u.id = c.unit_id
JOIN live_leases l ON l.id = c.lease_id
JOIN live_tenants t ON t.id = l.primary_tenant_id
JOIN controls k ON k.id = c.id
JOIN parsed h ON h.id = c.id
WHERE coalesce(c.terminate_date, 'infinity') >= DATE '2025-07-01' OR l.month_to_month
