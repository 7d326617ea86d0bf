SELECT dataset_source, source_row_id, burnout_target FROM unified
