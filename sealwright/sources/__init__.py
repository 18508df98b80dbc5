"""Readers: the object listing, keyring documents, rule manifests, notifications and file trees."""
