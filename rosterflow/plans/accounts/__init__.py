"""Provisioning of user accounts, nicknames and mailing lists."""
