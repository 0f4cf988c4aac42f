"""Readers and writers: raw exports, staging files, tables and stores."""
