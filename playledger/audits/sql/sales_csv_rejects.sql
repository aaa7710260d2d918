SELECT file_name, line_text, reject_reason FROM csv_judged WHERE reject_reason IS NOT NULL
