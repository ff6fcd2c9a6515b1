-- uses: csv_records
SELECT file_name, line_no, line, problem FROM csv_records WHERE problem IS NOT NULL
