SELECT status, count(*) AS order_count
FROM stg_orders
WHERE status NOT IN ('pago', 'pendente', 'cancelado', 'reembolsado')
GROUP BY status
