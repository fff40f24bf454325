WITH {{feed_reports}}
SELECT DISTINCT {{report_columns}} FROM reports
