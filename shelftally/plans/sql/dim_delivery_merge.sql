SELECT DISTINCT
    delivery_id, is_express_delivery, is_nextday_delivery, is_normal_delivery,
    order_route, freeship_campaign, fastest_delivery_time
FROM ${keyed_staged_rows}
