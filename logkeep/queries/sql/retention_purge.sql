SELECT log.* FROM log JOIN cutoffs USING (source) WHERE cutoff IS NULL OR file_name >= cutoff
