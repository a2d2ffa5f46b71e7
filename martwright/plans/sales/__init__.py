"""Daily sales: automatic CSV ingestion, a CDC stream merged every minute, and recovery."""
