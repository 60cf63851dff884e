"""Jobs that ingest the web analytics vendor's exports (syncs) into the lake."""
