"""Customer analytics: purchase behaviour, retention and recommendations."""
