-- include: refresh_stats
