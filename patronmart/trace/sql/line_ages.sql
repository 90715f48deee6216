SELECT id,
    CAST(DATE '2020-03-15' - order_date AS INTEGER) AS days_since_order,
    CAST(DATE '2020-03-15' - ship_date AS INTEGER) AS days_since_shipment
FROM priced
