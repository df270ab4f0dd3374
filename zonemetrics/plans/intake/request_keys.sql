SELECT record_id, cache_key AS compat_key, complete_key FROM ${keyed_requests}
