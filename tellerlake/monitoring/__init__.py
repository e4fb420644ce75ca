"""CDC stream monitoring: connector health, consumer lag, missing messages and latency."""
