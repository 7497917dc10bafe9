-- Reports with a parsable time in the five-group case-document form.
SELECT wx_station, strftime(ts, '%Y-%m-%dT%H:%M:%S') AS date, TMP AS tmp, WND AS wnd, SLP AS slp, VIS AS vis, DEW AS dew
FROM (SELECT *, CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(replace(DATE, ' ', 'T'), '%Y-%m-%dT%H:%M:%S') END AS ts FROM weather_reports)
WHERE ts IS NOT NULL
