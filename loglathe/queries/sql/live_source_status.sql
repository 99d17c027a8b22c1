-- Each host's newest snapshot.
SELECT host, polled_at AS last_seen, snapshot_id, dataset, payload,
       epoch_us(max(polled_at) OVER ()) - epoch_us(polled_at) > 1209600000000 AS silent
FROM metric_snapshots
QUALIFY row_number() OVER (PARTITION BY host ORDER BY polled_at DESC, snapshot_id DESC) = 1
