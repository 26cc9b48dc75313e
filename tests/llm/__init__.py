"""Tests for the text operators. All texts, chats and credentials are synthetic."""
