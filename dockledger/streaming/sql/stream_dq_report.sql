SELECT * FROM {dq_report}
