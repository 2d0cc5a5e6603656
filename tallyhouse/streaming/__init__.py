"""Structured Streaming front ends: stage lines, keep running revenue and upsert customers as files land."""
