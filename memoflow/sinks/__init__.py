"""Writers: the local shard store and the published dataset."""
