"""Typed readers and writers: the session export, the catalogues and the stored warehouse."""
