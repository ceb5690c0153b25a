SELECT a.* REPLACE ([c FOR c IN a.charges IF c.charge_id IS NOT NULL] AS charges),
    coalesce(r.entries, []) AS recoveries, coalesce(u.entries, []) AS utilities,
        coalesce(d.entries, []) AS credit_letters
FROM lease_abstract a
LEFT JOIN (
    SELECT lease_id,
        list_sort(list(struct_pack(charge_id, control_name, base_year, base_amount, manual_percent))) AS entries
    FROM recovery_terms GROUP BY lease_id
) r USING (lease_id)
LEFT JOIN (
    SELECT lease_id, list_sort(list(struct_pack(unit_id, utility_name, utility_description))) AS entries
    FROM lease_utilities GROUP BY lease_id
) u USING (lease_id)
LEFT JOIN (
    SELECT lease_id,
        list_sort(list(struct_pack(deposit_id, letter_amount, letter_bank, letter_expiration, has_attachment)))
            AS entries
    FROM deposit_refunds_and_credit_letters GROUP BY lease_id
) d USING (lease_id)
WHERE a.lease_id IN (SELECT lease_id FROM abstract_charges WHERE charge_id IS NOT NULL)
