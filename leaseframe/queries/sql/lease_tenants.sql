SELECT id AS lease_id, name AS lease_name, status, lease_start, lease_end, move_in, intended_move_out, actual_move_out,
    tenant_name, tenant_email, tenant_balance
FROM placed_leases
WHERE has_tenant
