"""Reports on sensor health, pressing force, and robot and tool utilisation."""
