-- One AP record per distinct landed element: the text of each leaf, entities decoded.
WITH elements AS (SELECT DISTINCT ON (reply_id, seq) reply_id, seq, wlc, xml FROM ap_replies)
SELECT reply_id, seq,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<name>([^<]*)</name>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS ap_name,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<wtp-mac>([^<]*)</wtp-mac>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS wtp_mac,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<ip-addr>([^<]*)</ip-addr>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS ip_addr,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<wtp-serial-num>([^<]*)</wtp-serial-num>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS wtp_serial_num,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<wtp-enet-mac>([^<]*)</wtp-enet-mac>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS wtp_enet_mac,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<radio-slots-in-use>([^<]*)</radio-slots-in-use>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS radio_slots,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<model>([^<]*)</model>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS model,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<num-slots>([^<]*)</num-slots>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS num_slots,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<sw-version>([^<]*)</sw-version>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS sw_version,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<location>([^<]*)</location>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS location,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<resolved-policy-tag>([^<]*)</resolved-policy-tag>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS r_policy_tag,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<resolved-site-tag>([^<]*)</resolved-site-tag>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS r_site_tag,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<resolved-rf-tag>([^<]*)</resolved-rf-tag>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS r_rf_tag,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<site-tag-name>([^<]*)</site-tag-name>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS site_tag_name,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<ap-profile>([^<]*)</ap-profile>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS ap_profile,
       replace(replace(replace(replace(replace(nullif(regexp_extract(xml, '<rf-tag-name>([^<]*)</rf-tag-name>', 1), ''),
               '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&apos;', ''''), '&amp;', '&') AS rf_tag_name,
       wlc
FROM elements
