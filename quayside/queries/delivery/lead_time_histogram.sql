-- uses: lead_time_values AS observations, equal_width_bins
SELECT * FROM equal_width_bins
