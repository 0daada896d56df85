"""The layered build, runnable jobs and their reference SQL."""
