SELECT file_name, app_id, filename, cnt, f, m, f18, f25, f35, f45, f55, f65, m18, m25, m35, m45, m55, m65
FROM report_rows
