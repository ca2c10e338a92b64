-- active_view: payload array in contract order plus lineage.
SELECT waybill, [waybill, scan_order_no, order_no, package_type, status, last_scan_at, last_scan, last_scan_point, reason, tag, order_type, dest_state, dest_city, dest_district, dest_street, dest_zip, zone, city_type, origin_state, sender_city, origin_urban_tier, client, merchant, region, pre_delivery_point, point, point_state, delivery_point, courier, pickup_type, signature_type, recipient_type, recipient_relation, order_created_at, left_client_warehouse_at, lm_pickup_at, pickup_loaded_at, pickup_next_stop, pickup_duration_h, pickup_transport_h, pickup_vehicle_closed_at, hub1_vehicle_opened_at, hub1_in_at, hub1_center, hub1_out_at, hub1_next_point, hub1_vehicle_closed_at, hub1_operation, hub2_vehicle_opened_at, hub2_in_at, hub2_center, hub2_out_at, hub2_next_point, hub2_vehicle_closed_at, hub2_operation, hub3_vehicle_opened_at, hub3_in_at, hub3_center, hub3_out_at, hub3_next_point, hub3_vehicle_closed_at, hub3_operation, point_vehicle_opened_at, inbound_at, point_dispatch_at, first_attempt_at, second_attempt_at, third_attempt_at, first_delivery_at, signed_at, point_dispatch_h, dispatch_transit_h, first_delivery_duration, point_signing_h, total_signing_h, hub1_transport_h, hub2_transport_h, hub3_transport_h, client_sla_days, due_at, closed_loop_days, closed_loop_due_at, overdue_h, overdue_days, problem_registered_at, problem_point, first_return_at] AS payload, source_file, period, row_num, imported_at, snapshot_date, supervisor, days_at_point, days_idle, days_overdue, band
FROM act
