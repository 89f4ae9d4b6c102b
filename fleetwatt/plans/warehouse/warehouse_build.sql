SELECT table_name, n_rows AS table_rows, n_rows AS csv_rows FROM ($table_row_counts)
