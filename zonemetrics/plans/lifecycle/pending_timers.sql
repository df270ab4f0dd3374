SELECT record_id, cache_key, opened_at, closed_at, outcome, waiting, retries FROM ${timers}
