-- Overlapping rides are joined into stretches, which are then intersected with the sessions.
WITH shifts AS (
    SELECT start_event_id, driver_id, date_trunc('second', online_at) AS starts,
           date_trunc('second', offline_at) AS ends
    FROM driver_online_sessions
    WHERE ends <= starts + INTERVAL 24 HOUR
), pieces AS (
    SELECT start_event_id, driver_id, work_date, greatest(starts, work_date::TIMESTAMP) AS since,
           least(ends, (work_date + 1)::TIMESTAMP) AS until
    FROM (SELECT *, unnest([starts::DATE, starts::DATE + 1]) AS work_date FROM shifts)
    WHERE since < until
), rides AS (
    SELECT driver_id, trip_id, date_trunc('second', pickup_at) AS starts,
           date_trunc('second', dropoff_at) AS ends
    FROM completed_trips WHERE starts < ends
), stretches AS (
    SELECT driver_id, ends,
           greatest(starts, max(ends) OVER (PARTITION BY driver_id ORDER BY starts, trip_id
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
               AS uncovered_from
    FROM rides
), measured AS (
    SELECT driver_id, work_date, date_sub('second', since, until) AS online,
           (SELECT sum(date_sub('second', greatest(since, uncovered_from), least(until, ends)))
            FROM stretches s
            WHERE s.driver_id = p.driver_id
              AND greatest(since, uncovered_from) < least(until, ends)) AS busy
    FROM pieces p
)
SELECT driver_id, work_date, sum(online)::BIGINT AS online_seconds,
       coalesce(sum(busy), 0)::BIGINT AS busy_seconds, busy_seconds / online_seconds AS utilisation
FROM measured
GROUP BY 1, 2
