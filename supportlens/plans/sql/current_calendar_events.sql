-- Latest version of each event.
WITH
ev AS (SELECT * FROM calendar_events QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY updated DESC) = 1)
SELECT event_id, calendar_id, start_time, end_time, status, summary, entry_points, attendees, updated FROM ev
