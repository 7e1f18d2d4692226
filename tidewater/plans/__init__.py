"""Layer builds, reports and the runnable jobs that compose them."""
