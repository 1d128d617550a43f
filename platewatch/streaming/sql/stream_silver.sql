SELECT DISTINCT * EXCLUDE (update_seq, batch_date, received_at) FROM ${cleaned_updates}
