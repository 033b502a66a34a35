"""Structured Streaming jobs that update results incrementally as files arrive.

Each job takes streaming DataFrames (see ``inbox``) and an output directory, starts its queries and returns
them. Checkpoints are stored in the same directory, so restarting with it resumes the job without losing
or duplicating rows. No job uses a watermark, so late data is never dropped.
"""
