"""Analysis plans: stages, the flagship answer, reports and runnable jobs."""
