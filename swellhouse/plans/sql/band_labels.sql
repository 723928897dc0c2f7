SELECT unnest(['POOR', 'FAIR', 'GOOD', 'VERY_GOOD', 'EXCELLENT']) AS surf_quality_band,
    unnest(['Poor', 'Fair', 'Good', 'Very Good', 'Excellent']) AS band_label, unnest([1, 2, 3, 4, 5]) AS standing
