"""In-query scoring and distributed training for the feed-forward classifier."""
