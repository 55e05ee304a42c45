-- Without the run's time.
WITH factory_orders_raw AS {exported_orders}, factory_deliveries_raw AS {exported_deliveries}
SELECT * FROM {dq_report}
