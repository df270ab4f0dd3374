-- Metric events that have a time, with it in whole seconds.
SELECT *, floor(epoch_s)::BIGINT AS sec FROM metric_events WHERE epoch_s IS NOT NULL
