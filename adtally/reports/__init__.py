"""Reports on delivery, audiences and clicks."""
