"""Readers, parsers and writers: tables, CSV extracts, uploads, tracking folders, bundles and logs."""
