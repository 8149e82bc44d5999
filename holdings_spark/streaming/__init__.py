"""Structured Streaming jobs that clean data and update balances as files arrive.

No stream uses a watermark, because a snapshot may arrive months late and must still be processed.
Each stream stores its checkpoint and tables under one output location and resumes from there.
"""
