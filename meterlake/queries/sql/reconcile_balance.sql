SELECT * EXCLUDE (late_pct) FROM ${watermark_sweep} WHERE delay_days = 62
