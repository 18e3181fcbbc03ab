SELECT pause_seq, start_seq, 'longtermevent' AS topic, NULL::BLOB AS record_key, encode(alert) AS record_value
FROM @stop_alert_console_job
